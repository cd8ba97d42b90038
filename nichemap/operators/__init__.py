"""DataFrame transformations and model fitting, independent of input and output paths."""
