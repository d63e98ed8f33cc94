"""Writers: raw archive, published text files, SQL views, printed reports."""
