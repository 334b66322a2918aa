"""Fire department dispatches: one row per unit sent to a call."""
