"""Follow-up studies on the significance, timing and location of the rain effect."""
