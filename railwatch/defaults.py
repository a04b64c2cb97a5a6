"""Default settings and allowed values for payment fields."""

from datetime import timedelta

# Metrics window duration and watermark delay.
WINDOW = timedelta(seconds=10)
DELAY = timedelta(seconds=5)

# How far a payment's event time may exceed its log append time when the clock skew check is enabled.
MAX_LEAD = timedelta(seconds=5)

# A window triggers an alert when its failure rate is strictly above this threshold.
ALERT_THRESHOLD = 0.05

# Payment statuses. Matching is exact and case-sensitive, so "failed" matches none of them.
SUCCESS = "SUCCESS"
FAILED = "FAILED"
PENDING = "PENDING"

# Allowed field values for a valid payment.
PAYMENT_TYPES = ("NEFT", "IMPS", "RTGS")
CURRENCY = "INR"
MIN_AMOUNT = 100
MAX_AMOUNT = 50_000
