-- include cleaned rows=${rows}
-- include tokens rows=${rows} stop=stop_words
-- include hashes rows=${rows}
