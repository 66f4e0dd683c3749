"""DataFrame-to-DataFrame operators.

None of them collects data rows to the driver; the only values gathered there are
small lists of labels (feed export names, CIDR prefix lengths).
"""
