-- Lines of the delivered files, as the archives hold them.
SELECT source_file, line_number, line FROM loan_lines
