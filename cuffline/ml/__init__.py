"""ML models that complement the threshold rules. They never override a rule-based classification."""
