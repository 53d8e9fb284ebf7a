"""The retail order pipeline and its reports, assembled from the operators."""
