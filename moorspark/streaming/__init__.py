"""Keep job results current while deliveries stream in."""
