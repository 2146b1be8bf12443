"""Table sinks: whole-table replace and append, and replacement of one time
or date window of a day-partitioned table."""
