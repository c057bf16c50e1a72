"""Parse delivered files into rows: sequence logs, configuration files and images."""
