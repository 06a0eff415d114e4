"""Jobs over a data folder: each function takes (spark, data_dir) and returns
the DataFrame its report or job produces.  Paths are always arguments."""
