"""The readmissions jobs composed from the operators: cleaning, warehouse, views, audits, checks, publishing."""
