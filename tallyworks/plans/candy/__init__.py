"""The candy survey: each form records a state, a color and the number of candies of that color."""
