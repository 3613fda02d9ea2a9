SELECT DISTINCT unnest(list_concat(aliases, [iso_code, provincia])) AS spelling, provincia AS listed_name FROM provinces
