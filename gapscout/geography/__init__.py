"""Distance-based supply and expansion analysis, since customers cross postal code boundaries."""
