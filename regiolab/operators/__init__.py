"""DataFrame operators over the register, lending and panel tables."""
