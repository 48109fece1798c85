"""Jobs that load, rebuild, audit and repair the bronze, silver and gold layers."""
