FROM {{positions}}
