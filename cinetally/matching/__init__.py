"""Entity resolution for listings: duplicates, sequels, remakes and similar films."""
