"""Rain intervals and strategies for joining traffic to them."""
