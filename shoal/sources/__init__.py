"""Where data comes from and goes to: pull files, CSV exports, stored tables."""
