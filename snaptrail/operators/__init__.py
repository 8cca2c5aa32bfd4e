"""Row-level change operators: classification, its views, reports and history analytics."""
