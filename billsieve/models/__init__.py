"""Models trained on the stored tables. Each has a `train` function that saves to a directory and a scoring function."""
