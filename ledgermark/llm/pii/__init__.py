"""Detection and redaction of personally identifiable information (PII).

``rules`` detects PII that matches a strict format. ``candidates`` generates other possible PII spans, which the
boosted trees in ``detector`` classify by format and context. ``examples`` generates synthetic training data, so no
annotated text is required.
"""
