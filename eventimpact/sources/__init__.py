"""Reading, staging and landing the traffic and weather data."""
