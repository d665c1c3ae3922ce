"""Network analytics for sessions, gateways, radio cells and SIM mobility."""
