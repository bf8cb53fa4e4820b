"""DataFrame-to-DataFrame building blocks, one module per area of the game."""
