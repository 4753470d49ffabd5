"""Readers for the warehouse's inputs: staged flights, delivery lines and geography."""
