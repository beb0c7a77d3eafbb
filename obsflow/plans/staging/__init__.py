"""Staging jobs: merge snapshot folders by column name and publish changed files."""
