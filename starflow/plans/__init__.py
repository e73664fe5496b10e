"""Star-schema builders and the reports and jobs over a folder of raw inputs."""
