"""Domain jobs: visit fact, guest and booking views, reports, clusters, model."""
