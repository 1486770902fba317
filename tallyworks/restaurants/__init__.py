"""Restaurant guide analytics: ratings, cuisines and value for money."""
