"""saleyard: Spark jobs that turn weekly property-sale files into analysis-ready tables."""
