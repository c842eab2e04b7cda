"""Domain tables composed from the operators: finance, marketing, people, quality, privacy, versions."""
