"""DataFrame operators: flatten, validate, table changes, staging, marts, reports, canonical, quality."""
