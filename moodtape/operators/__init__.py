"""DataFrame-to-DataFrame operators.

Raw rows may contain any number of duplicates, so they are only filtered or aggregated. Operators
apply windows partitioned by symbol only after deduplicating to one bar per symbol and date, which
bounds each partition by the number of calendar days.
"""
