"""Dashboards, audits and analyses, implemented as DataFrame transformations."""
