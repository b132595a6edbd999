"""DataFrame-to-DataFrame operators. They handle any number of days at once."""
