coalesce(nullif(trim(program, ${space}), ''), '<Missing Program>')
