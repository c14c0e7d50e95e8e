"""Plain documents stored under explicit ids."""
