regexp_extract_all('${trip_columns}', '\w+')
