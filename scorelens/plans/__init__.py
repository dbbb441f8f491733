"""Jobs over a folder of input tables: each function takes a session and the folder and returns a DataFrame."""
