"""DataFrame operators of the mining job and of the analyses built on it."""
