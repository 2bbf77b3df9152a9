FROM (VALUES (1, TIMESTAMPTZ '2026-03-02 12:00:00Z'), (2, TIMESTAMPTZ '2026-03-02 18:00:00Z'),
  (3, TIMESTAMPTZ 'infinity')) AS look_ins(number, until)
