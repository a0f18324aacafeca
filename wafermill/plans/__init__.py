"""Query plans over a landing folder: replay of all loads, and the analyses of its results."""
