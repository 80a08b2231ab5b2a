"""Input tables, stored results and the shared working directory."""
