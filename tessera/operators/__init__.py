"""DataFrame-to-DataFrame operators: corpus analytics, clustering, trips and records."""
