"""The three main jobs: birth years, risk scores, and their join for the graph application."""
