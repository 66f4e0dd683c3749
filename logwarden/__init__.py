"""logwarden: security triage of web access logs as Spark DataFrame jobs.

Raw server logs become typed request tables, client addresses are resolved to
their autonomous system by a range join, domestic ISP traffic is separated,
per-address rates and error shares are summarised per day and rolled up per
week with threat flags, and results are matched against an IP reputation feed.
"""

__version__ = "0.1.0"
