"""Relational operators over box scores, rosters and pages."""
