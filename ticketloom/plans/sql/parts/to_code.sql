trim(${space}).upper().regexp_replace('^FRS', '').translate(${space}, '').trim('.')
