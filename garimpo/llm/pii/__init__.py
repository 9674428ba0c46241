"""Detection and redaction of personal data and secrets, in built-in expressions only.

Strict patterns find what is certain. Loose generators then propose overlapping candidates, boosted
trees score each by its format and context, and calibrated thresholds choose among them.
"""
