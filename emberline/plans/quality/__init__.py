"""Data quality audits that explain which input rows the reports drop, merge or miscount."""
