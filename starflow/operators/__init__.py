"""Schema-independent DataFrame operators: latest-per-key, ranks, checks, sketches, graphs."""
