"""Read-only reports on listings, aliases, the schedule and links."""
