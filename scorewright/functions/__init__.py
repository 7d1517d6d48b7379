"""Job-independent utilities: column expressions, a skew-aware join and a Newton solver."""
