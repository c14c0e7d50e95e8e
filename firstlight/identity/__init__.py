"""Identity resolution: grouping devices into persons by their shared accounts."""
