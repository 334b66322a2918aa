"""Temperature series, each stored as an array of integer readings in degrees Celsius."""
