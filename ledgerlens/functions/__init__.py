"""Column expressions used by the reports: dates, ratios, labels and text."""

from ledgerlens.functions.dates import (
    month_bucket, period_label, shift_months, timestamp_literal,
)
from ledgerlens.functions.numbers import (
    currency_label, fixed_decimals, grouped_number, money, money_resum, money_sum, pct_change,
    safe_ratio, scaled_magnitude, signed_infinite_ratio,
)
from ledgerlens.functions.text import last_token
