"""Generic DataFrame operators used by the reports: per-name aggregation,
ranking and top-k, paging, latest-row selection and list membership."""
