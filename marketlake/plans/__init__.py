"""Jobs and table-level entry points that wire operators to their inputs."""
