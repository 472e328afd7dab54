"""DataFrame transformations. Unless documented otherwise, `readings` means valid, typed readings."""
