"""DataFrame-to-DataFrame operators: validation, integrity, fees, rankings, trends and profiles."""
