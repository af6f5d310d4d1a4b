"""Graph analysis of links between cards and between users."""
