"""DataFrame operators: sessions, row expansion, per-group top-k, checks."""
