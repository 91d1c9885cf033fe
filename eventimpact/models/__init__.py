"""Explanatory and predictive models of the impact of rain on traffic."""
