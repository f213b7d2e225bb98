"""Pattern mining: market basket analysis, purchase sequences and user similarity."""
