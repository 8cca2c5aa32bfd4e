"""Ready-made jobs over the staff, assignment and directory tables, each taking a data folder."""
